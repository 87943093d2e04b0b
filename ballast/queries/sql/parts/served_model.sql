SELECT version_no, model_dir FROM {{champion_lookup}} WHERE model_name = 'survival_main'
