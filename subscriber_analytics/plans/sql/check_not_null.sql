SELECT id FROM app_users WHERE email IS NULL
