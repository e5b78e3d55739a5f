{{plans.dimensions.code_list_dims_refresh}}
