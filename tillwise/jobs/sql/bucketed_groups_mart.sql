SELECT * FROM groups_mart
