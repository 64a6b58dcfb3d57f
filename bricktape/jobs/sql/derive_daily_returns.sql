SELECT ticker, trade_date, daily_return,
       if(bar_no >= 7, mean_of_7, NULL) AS ma_7, if(bar_no >= 30, mean_of_30, NULL) AS ma_30
FROM moves
