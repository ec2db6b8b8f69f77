SELECT * FROM cleaned_flights
