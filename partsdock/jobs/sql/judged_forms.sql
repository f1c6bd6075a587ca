SELECT *, submission_id NOT IN (SELECT submission_id FROM {{form_errors}}) AS ok FROM {{item_master}}
