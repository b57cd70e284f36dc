-- Distinct request locations with request counts.
SELECT incident_address, street_name, city, borough, incident_zip, latitude, longitude, COUNT(*) AS requests
FROM request_store
GROUP BY incident_address, street_name, city, borough, incident_zip, latitude, longitude
