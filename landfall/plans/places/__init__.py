"""City and country data: the master list, costs, economic indicators, weather, tags and documents."""
