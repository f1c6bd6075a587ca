SELECT submission_id, n - 1 AS pos, level_pricing_method AS method_code,
       if(method_code = 'net_cost', level_net_list_price, level_pl_list_price) AS list_price,
       if(method_code = 'net_cost', '', level_pl_jobber_price) AS jobber_price,
       if(method_code = 'net_cost', level_net_net_cost, level_pl_net_cost) AS pricing_amount,
       if(method_code = 'net_cost', level_net_effective_date, level_pl_effective_date) AS effective_date
FROM {{price_levels}}
WHERE method_code IN ('net_cost', 'price_levels')
