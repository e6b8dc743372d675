SELECT region, year, total_apprentices, previous_total FROM regional_growth
