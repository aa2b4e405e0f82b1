-- Current customers with the list of their current addresses.
SELECT p.id, p.title, p.first_name, p.last_name, p.email,
       coalesce((SELECT list({'id': a.id, 'street': a.street, 'zip_code': a.zip_code, 'city': a.city} ORDER BY a.id)
                 FROM {{address_current}} a WHERE a.person_id = p.id), []) AS addresses
FROM {{person_current}} p
