select economy_id, month, season, season_carried, lvl, slp, d6_ff, d6_10, phase, eq6, dsp6, stance, n_s, n_t, n_h, s24,
       columns('^f_[st]\d$'), if(stance in ('normal', 'nochase'), false, columns('^f_h\d$')) as "\0",
       ff, y2, y10, baa, spx, sma10, spxgap, spr, y2ff, ffgap, claims3, ff12, y1012, baa12, usd12,
       sahm, sloos, lr_ff, claims, rec, ff_3m_ago, y10_3m_ago, year(month) >= 1987 as in_display_window
from labelled_months
where variant = 0
