-- Stored requests with the agency name joined back, in source column order.
SELECT s.unique_key,
       s.created_date,
       s.closed_date,
       s.agency,
       a.agency_name,
       s.complaint_type,
       s.descriptor,
       s.location_type,
       s.incident_zip,
       s.incident_address,
       s.street_name,
       s.cross_street_1,
       s.cross_street_2,
       s.intersection_street_1,
       s.intersection_street_2,
       s.address_type,
       s.city,
       s.landmark,
       s.facility_type,
       s.status,
       s.due_date,
       s.resolution_description,
       s.resolution_action_updated_date,
       s.community_board,
       s.bbl,
       s.borough,
       s.x_coordinate_state_plane,
       s.y_coordinate_state_plane,
       s.open_data_channel_type,
       s.park_facility_name,
       s.park_borough,
       s.vehicle_type,
       s.taxi_company_borough,
       s.taxi_pick_up_location,
       s.bridge_highway_name,
       s.bridge_highway_direction,
       s.road_ramp,
       s.bridge_highway_segment,
       s.latitude,
       s.longitude,
       s.location
FROM request_store s
LEFT JOIN agency_dim a ON s.agency = a.agency
