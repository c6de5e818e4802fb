SELECT *
FROM claimant_third_party_any_kind
WHERE product = 'motor' OR starts_with(exposure_id, 'mig:hhtp')
