-- Access decision per request from its route and caller.
SELECT seq, action,
  CASE WHEN action IN ('POST /auth/register', 'POST /quote', 'GET /zones',
                       'GET /shipments/{tracking_number}') THEN 'allowed'
       WHEN actor_id IS NULL THEN 'unauthorized'
       WHEN action IN ('GET /users', 'POST /users', 'PUT /users/{id}', 'DELETE /users/{id}',
                       'POST /users/{id}/reset-password', 'GET /customers',
                       'GET /customers/stats', 'GET /drivers', 'POST /drivers',
                       'PUT /drivers/{id}', 'DELETE /drivers/{id}', 'POST /zones',
                       'PUT /zones/{id}', 'DELETE /zones/{id}')
            AND actor_role IS DISTINCT FROM 'admin' THEN 'forbidden'
       ELSE 'allowed' END AS decision
FROM api_requests
