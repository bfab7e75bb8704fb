tenure_months, monthly_charges, num_addon_services, tenure_group, charges_tier
