-- Each overview customer with its addresses ascending by address id.
SELECT c.id, c.company_name, u.name, u.email,
       COALESCE((SELECT list({'id': a.id, 'type': a.type, 'label': a.label,
                              'address_line1': a.address_line1, 'city': a.city,
                              'state_province': a.state_province, 'postal_code': a.postal_code,
                              'country': a.country, 'is_default': a.is_default} ORDER BY a.id)
                 FROM customer_addresses a WHERE a.customer_id = c.id), []) AS addresses
FROM customers c JOIN users u ON c.user_id = u.id
