SELECT * EXCLUDE (linking_policy) FROM loads_by_policy WHERE linking_policy = 'claim_fallback'
