SELECT ticker, trade_date, close_index, volume_x FROM moves
