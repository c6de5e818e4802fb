SELECT if(regexp_matches(incident_id, '[0-9]'), regexp_replace(incident_id, '[0-9].*', '', 's'),
          rtrim(incident_id, ' ')) AS id_prefix,
       loss_party, count(*) AS exposures
FROM hh_orphan_exposure_list
GROUP BY ALL
