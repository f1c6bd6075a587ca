SELECT *, object_path[8:] AS blob_path FROM {{scan_objects}} WHERE prefix(object_path, 'bronze/raw/') AND kind = 'assets'
