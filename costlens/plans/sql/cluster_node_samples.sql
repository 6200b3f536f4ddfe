SELECT p.cluster_name, t.*
FROM node_timeline t
JOIN (SELECT DISTINCT cluster_id, cluster_name FROM cluster_history WHERE starts_with(cluster_name, 'shared')) p
  ON p.cluster_id = t.cluster_id
