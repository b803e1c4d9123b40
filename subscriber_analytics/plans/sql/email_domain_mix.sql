SELECT CASE WHEN contains(email, '@') THEN split_part(email, '@', -1) END AS domain, subscription_type,
       count(*) FILTER (WHERE email <> 'test@example.com') AS users,
       count(*) FILTER (WHERE email = 'test@example.com') AS placeholder_users
FROM users_csv GROUP BY ALL
