SELECT * FROM clusters_latest_x
