SELECT file_id, file_name, strlen(body) AS size_bytes, md5(body) AS checksum FROM landing_files
