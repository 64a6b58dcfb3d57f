SELECT ticker, company_name, sector, trade_date, close_price
FROM bars JOIN companies USING (ticker)
QUALIFY trade_date = max(trade_date) OVER () AND is_city_hq = 1
