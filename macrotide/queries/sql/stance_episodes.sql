select * exclude (variant, scenario) from variant_episodes where variant = 0
