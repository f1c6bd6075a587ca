SELECT upload_id, route, reject_reason FROM {{routed_uploads}}
