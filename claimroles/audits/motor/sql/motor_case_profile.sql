SELECT case_id, count(*) AS exposures, count(incident_id) AS with_incident,
       count(*) FILTER (is_vehicle) AS on_vehicle_incident,
       string_agg(entry, ' | ' ORDER BY entry) AS evidence
FROM (SELECT *, origin || ' exposure ' || exposure_id || ' ' || coalesce(
                 'on incident ' || incident_id
                     || coalesce(' of type ' || incident_type, ' of no known type'),
                 'with no incident') AS entry
      FROM classed_motor_exposures WHERE is_tp)
GROUP BY case_id
