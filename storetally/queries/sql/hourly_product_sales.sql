SELECT * FROM hour_sales
