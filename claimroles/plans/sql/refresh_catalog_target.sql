-- The second refresh stands, unless duplicate keys have it refused.
SELECT * FROM load_contact_roles WHERE NOT EXISTS (SELECT 1 FROM duplicate_keys WHERE blocks_load)
UNION ALL
SELECT * FROM load_claim_fallback WHERE EXISTS (SELECT 1 FROM duplicate_keys WHERE blocks_load)
