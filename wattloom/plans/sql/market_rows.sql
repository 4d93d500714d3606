SELECT * REPLACE (if(isnan(price), NULL, price) AS price, if(isnan(demand), NULL, demand) AS demand) FROM market_series
