SELECT * FROM periods_mart
