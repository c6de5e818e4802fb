SELECT exposure_hint, role, link_incident, link_exposure
FROM role_rules
WHERE lower(rtrim(product, ' ')) = 'motor' AND lower(rtrim(link_incident, ' ')) = 'yes'
  AND contains(upper(exposure_hint), 'THIRDPARTY') IS NOT TRUE
