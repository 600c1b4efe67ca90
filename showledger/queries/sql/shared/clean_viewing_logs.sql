SELECT *, CASE WHEN completion_flag[1] IN ('y', 'Y', 'n', 'N')
               THEN completion_flag[1] IN ('y', 'Y') END AS completed
FROM bronze_viewing_logs WHERE log_id IS NOT NULL
