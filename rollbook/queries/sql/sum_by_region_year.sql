SELECT region, year, total_apprentices FROM regional_growth
