select economy_id, month, season, phase, stance, n_s, n_t, n_h from regime
