WITH {{audited_passengers}}
SELECT passenger_id, first_name, last_name, aadhaar_invalid_format, aadhaar_id_hash, email_masked, phone_masked FROM apass
