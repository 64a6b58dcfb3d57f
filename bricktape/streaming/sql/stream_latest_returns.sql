SELECT ticker, trade_date, close_price, daily_return,
       if(bar_no >= 7, mean_of_7, NULL) AS ma_7, if(bar_no >= 30, mean_of_30, NULL) AS ma_30
FROM moves
QUALIFY bar_no = max(bar_no) OVER (PARTITION BY ticker)
