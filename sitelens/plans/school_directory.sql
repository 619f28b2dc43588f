-- All schools with sector, elementary flag and students per teacher.
SELECT school_id, latitude, longitude, enrollment,
       CAST(enrollment AS DOUBLE) / nullif(ft_teacher, 0) AS student_per_teacher, sector AS type,
       CASE WHEN (sector = 'PUBLIC' AND level IN ('ELEMENTARY', 'PREKINDERGARTEN'))
              OR (sector = 'PRIVATE' AND level = '1') THEN 'ELEMENTARY' END AS level
FROM schools
