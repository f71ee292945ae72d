WITH {{silver}}
SELECT booking_id, flight_id, passenger_id, status, passport_number, emergency_contact_name, emergency_contact_phone FROM slb
