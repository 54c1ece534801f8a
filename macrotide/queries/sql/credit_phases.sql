select economy_id, month, reading, phase from cycle_labels
