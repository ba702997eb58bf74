SELECT * FROM merged_deaths
