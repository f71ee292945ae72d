WITH {{audited_bookings}}
SELECT booking_id, flight_id, passenger_id, status, status_reported_missing, passport_number_hash FROM ab
