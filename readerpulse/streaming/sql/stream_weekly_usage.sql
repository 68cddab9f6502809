SELECT * EXCLUDE (product, shares) FROM ({usage_master_incremental}) WHERE product = 'All'
