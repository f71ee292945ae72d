WITH {{silver}}
SELECT passenger_id, first_name, last_name, aadhaar_id, email, phone FROM sls
