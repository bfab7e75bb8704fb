dependents, paperless_billing, partner, senior_citizen, contract_internet_month_to_month_fiber_optic,
contract_internet_month_to_month_no, contract_internet_one_year_dsl, contract_internet_one_year_fiber_optic,
contract_internet_one_year_no, contract_internet_two_year_dsl, contract_internet_two_year_fiber_optic,
contract_internet_two_year_no, contract_one_year, contract_two_year, internet_service_fiber_optic,
internet_service_no, payment_method_credit_card_automatic, payment_method_electronic_check,
payment_method_mailed_check, multiple_lines_no_phone_service, multiple_lines_yes,
online_security_no_internet_service, online_security_yes, online_backup_no_internet_service, online_backup_yes,
device_protection_no_internet_service, device_protection_yes, tech_support_no_internet_service, tech_support_yes,
streaming_tv_no_internet_service, streaming_tv_yes, streaming_movies_no_internet_service, streaming_movies_yes
