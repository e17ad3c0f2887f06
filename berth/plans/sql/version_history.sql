SELECT container_no, container_type, owner_type, valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
WHERE container_no = (SELECT min(container_no) FROM (SELECT container_no FROM versions GROUP BY container_no HAVING count(*) > 1))
