select economy_id, month, lvl, slp, season, season_carried from cycle_labels
