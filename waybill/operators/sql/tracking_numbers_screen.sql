-- Public tracking lookups and whether the number has the accepted form.
SELECT seq, path_arg AS tracking_number,
       COALESCE(starts_with(path_arg, 'GEX') AND octet_length(encode(path_arg)) = 11, false)
         AS valid
FROM api_requests WHERE action = 'GET /shipments/{tracking_number}'
