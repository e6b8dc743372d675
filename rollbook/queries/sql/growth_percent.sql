SELECT * FROM regional_growth
