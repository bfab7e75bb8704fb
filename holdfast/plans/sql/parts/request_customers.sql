customers AS (
    SELECT request_id AS id, NULL::VARCHAR AS gender, * REPLACE (
        if(internet_service = 'No', 'No internet service', online_security) AS online_security,
        if(internet_service = 'No', 'No internet service', online_backup) AS online_backup,
        if(internet_service = 'No', 'No internet service', device_protection) AS device_protection,
        if(internet_service = 'No', 'No internet service', tech_support) AS tech_support,
        if(internet_service = 'No', 'No internet service', streaming_tv) AS streaming_tv,
        if(internet_service = 'No', 'No internet service', streaming_movies) AS streaming_movies,
        if(phone_service = 'No', 'No phone service', multiple_lines) AS multiple_lines)
    FROM (SELECT DISTINCT * FROM form_requests)
)
