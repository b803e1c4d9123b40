SELECT id FROM users_csv WHERE subscription_type = 'Premium' AND country = 'Estmark'
