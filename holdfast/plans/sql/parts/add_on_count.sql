len(list_filter([online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies],
    lambda add_on: add_on = 'Yes'))::INT
