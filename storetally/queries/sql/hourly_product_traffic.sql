SELECT * FROM hour_traffic
