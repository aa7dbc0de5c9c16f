-- The deals table after the whole change feed (the merge stream's result).
SELECT * FROM ({deal_merge})
