SELECT * EXCLUDE (dealer, remark, pos_size, multiplier) FROM ($prepare_quotes)
