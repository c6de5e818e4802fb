SELECT product, exposure_id, role, count(DISTINCT claim_contact_id) AS claim_contacts
FROM decode_role_headers
WHERE exposure_id IS NOT NULL
GROUP BY ALL
HAVING claim_contacts > 1
