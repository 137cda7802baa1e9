-- Ten most similar products per product by cosine of buyer sets (brute-force self-join).
WITH cb AS (
  SELECT DISTINCT CustomerID, StockCode FROM invoice_lines
  WHERE StockCode IS NOT NULL AND CustomerID IS NOT NULL AND Quantity > 0
), n AS (SELECT StockCode, count(*) AS n FROM cb GROUP BY 1
), c AS (
  SELECT x.StockCode AS a, y.StockCode AS b, count(*) AS c
  FROM cb x JOIN cb y ON x.CustomerID = y.CustomerID AND x.StockCode <> y.StockCode GROUP BY 1, 2
), s AS (
  SELECT a, b, c / sqrt(na.n * nb.n) AS sim, CAST(c * c AS DOUBLE) / CAST(na.n * nb.n AS DOUBLE) AS k
  FROM c JOIN n na ON na.StockCode = a JOIN n nb ON nb.StockCode = b
), r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY k DESC, b ASC) AS rank FROM s)
SELECT a AS StockCode, b AS other, sim AS similarity, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
