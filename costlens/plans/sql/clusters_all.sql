SELECT * FROM clusters_all_x
