select economy_id, month, lag(stance) over (partition by economy_id order by month) as previous_stance, stance
from labelled_months
