select economy_id, month, columns('^f_[sth]\d$'), n_s, n_t, n_h, s24, trigger_reduce from flag_values
