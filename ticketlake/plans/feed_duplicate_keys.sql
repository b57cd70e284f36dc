-- Keys fetched at two or more positions within a run.
WITH conformed AS (
    SELECT page, pos, run_no,
           CASE WHEN unique_key IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unique_key END AS unique_key,
           CASE WHEN created_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE created_date END AS created_date,
           CASE WHEN closed_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE closed_date END AS closed_date,
           CASE WHEN agency IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE agency END AS agency,
           CASE WHEN agency_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE agency_name END AS agency_name,
           CASE WHEN complaint_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE complaint_type END AS complaint_type,
           CASE WHEN descriptor IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE descriptor END AS descriptor,
           CASE WHEN location_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE location_type END AS location_type,
           CASE WHEN incident_zip IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE incident_zip END AS incident_zip,
           CASE WHEN incident_address IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE incident_address END AS incident_address,
           CASE WHEN street_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE street_name END AS street_name,
           CASE WHEN cross_street_1 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE cross_street_1 END AS cross_street_1,
           CASE WHEN cross_street_2 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE cross_street_2 END AS cross_street_2,
           CASE WHEN intersection_street_1 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE intersection_street_1 END AS intersection_street_1,
           CASE WHEN intersection_street_2 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE intersection_street_2 END AS intersection_street_2,
           CASE WHEN address_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE address_type END AS address_type,
           CASE WHEN city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE city END AS city,
           CASE WHEN landmark IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE landmark END AS landmark,
           CASE WHEN facility_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE facility_type END AS facility_type,
           CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status,
           CASE WHEN due_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE due_date END AS due_date,
           CASE WHEN resolution_description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE resolution_description END AS resolution_description,
           CASE WHEN resolution_action_updated_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE resolution_action_updated_date END AS resolution_action_updated_date,
           CASE WHEN community_board IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE community_board END AS community_board,
           CASE WHEN bbl IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE bbl END AS bbl,
           CASE WHEN borough IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE borough END AS borough,
           CASE WHEN x_coordinate_state_plane IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE x_coordinate_state_plane END AS x_coordinate_state_plane,
           CASE WHEN y_coordinate_state_plane IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE y_coordinate_state_plane END AS y_coordinate_state_plane,
           CASE WHEN open_data_channel_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE open_data_channel_type END AS open_data_channel_type,
           CASE WHEN park_facility_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE park_facility_name END AS park_facility_name,
           CASE WHEN park_borough IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE park_borough END AS park_borough,
           CASE WHEN vehicle_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE vehicle_type END AS vehicle_type,
           CASE WHEN taxi_company_borough IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE taxi_company_borough END AS taxi_company_borough,
           CASE WHEN taxi_pick_up_location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE taxi_pick_up_location END AS taxi_pick_up_location,
           CASE WHEN bridge_highway_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE bridge_highway_name END AS bridge_highway_name,
           CASE WHEN bridge_highway_direction IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE bridge_highway_direction END AS bridge_highway_direction,
           CASE WHEN road_ramp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE road_ramp END AS road_ramp,
           CASE WHEN bridge_highway_segment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE bridge_highway_segment END AS bridge_highway_segment,
           CASE WHEN regexp_full_match(CAST(latitude AS VARCHAR), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CAST(latitude AS VARCHAR) AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(CAST(longitude AS VARCHAR), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CAST(longitude AS VARCHAR) AS DOUBLE) END AS longitude,
           CASE WHEN location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE location END AS location
    FROM request_feed
),
positions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY page, pos) AS copy_no FROM conformed
    ) WHERE copy_no = 1
),
k AS (
    SELECT run_no, unique_key, COUNT(*) AS copies,
           arg_min(page, (page, pos)) AS first_page, arg_min(pos, (page, pos)) AS first_pos,
           COUNT(DISTINCT (COALESCE(CAST(unique_key AS VARCHAR), chr(1)), COALESCE(CAST(created_date AS VARCHAR), chr(1)), COALESCE(CAST(closed_date AS VARCHAR), chr(1)), COALESCE(CAST(agency AS VARCHAR), chr(1)), COALESCE(CAST(agency_name AS VARCHAR), chr(1)), COALESCE(CAST(complaint_type AS VARCHAR), chr(1)), COALESCE(CAST(descriptor AS VARCHAR), chr(1)), COALESCE(CAST(location_type AS VARCHAR), chr(1)), COALESCE(CAST(incident_zip AS VARCHAR), chr(1)), COALESCE(CAST(incident_address AS VARCHAR), chr(1)), COALESCE(CAST(street_name AS VARCHAR), chr(1)), COALESCE(CAST(cross_street_1 AS VARCHAR), chr(1)), COALESCE(CAST(cross_street_2 AS VARCHAR), chr(1)), COALESCE(CAST(intersection_street_1 AS VARCHAR), chr(1)), COALESCE(CAST(intersection_street_2 AS VARCHAR), chr(1)), COALESCE(CAST(address_type AS VARCHAR), chr(1)), COALESCE(CAST(city AS VARCHAR), chr(1)), COALESCE(CAST(landmark AS VARCHAR), chr(1)), COALESCE(CAST(facility_type AS VARCHAR), chr(1)), COALESCE(CAST(status AS VARCHAR), chr(1)), COALESCE(CAST(due_date AS VARCHAR), chr(1)), COALESCE(CAST(resolution_description AS VARCHAR), chr(1)), COALESCE(CAST(resolution_action_updated_date AS VARCHAR), chr(1)), COALESCE(CAST(community_board AS VARCHAR), chr(1)), COALESCE(CAST(bbl AS VARCHAR), chr(1)), COALESCE(CAST(borough AS VARCHAR), chr(1)), COALESCE(CAST(x_coordinate_state_plane AS VARCHAR), chr(1)), COALESCE(CAST(y_coordinate_state_plane AS VARCHAR), chr(1)), COALESCE(CAST(open_data_channel_type AS VARCHAR), chr(1)), COALESCE(CAST(park_facility_name AS VARCHAR), chr(1)), COALESCE(CAST(park_borough AS VARCHAR), chr(1)), COALESCE(CAST(vehicle_type AS VARCHAR), chr(1)), COALESCE(CAST(taxi_company_borough AS VARCHAR), chr(1)), COALESCE(CAST(taxi_pick_up_location AS VARCHAR), chr(1)), COALESCE(CAST(bridge_highway_name AS VARCHAR), chr(1)), COALESCE(CAST(bridge_highway_direction AS VARCHAR), chr(1)), COALESCE(CAST(road_ramp AS VARCHAR), chr(1)), COALESCE(CAST(bridge_highway_segment AS VARCHAR), chr(1)), COALESCE(CAST(latitude AS VARCHAR), chr(1)), COALESCE(CAST(longitude AS VARCHAR), chr(1)), COALESCE(CAST(location AS VARCHAR), chr(1)))) AS versions
    FROM positions
    WHERE unique_key IS NOT NULL
    GROUP BY run_no, unique_key
)
SELECT run_no, unique_key, copies, first_page, first_pos, versions > 1 AS differing
FROM k WHERE copies >= 2
