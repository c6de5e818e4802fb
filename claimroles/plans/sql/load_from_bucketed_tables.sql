SELECT * FROM load_contact_roles
