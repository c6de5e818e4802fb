SELECT case_id, count(DISTINCT exposure_id) AS exposures, count(DISTINCT incident_id) AS incidents,
       count(DISTINCT incident_id) FILTER (lower(rtrim(subtype, ' ')) = 'vehicleincident')
           AS vehicle_incidents,
       array_to_string(list_sort(list(exposure_id || coalesce(
           ' on incident ' || incident_id || coalesce(' of type ' || subtype, ' of no known type'),
           ' with no incident'))), ' | ') AS evidence
FROM hh_case_detail
GROUP BY case_id
