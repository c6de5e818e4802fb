SELECT case_id, count(*) FILTER (starts_with(exposure_id, 'mig:hhtp')) AS own_exposures,
       count(*) - own_exposures AS other_exposures,
       min(exposure_id) FILTER (NOT starts_with(exposure_id, 'mig:hhtp'))
           AS lowest_other_exposure_id
FROM exposures_household
SEMI JOIN hh_third_party_cases USING (case_id)
GROUP BY case_id
HAVING other_exposures > 0
