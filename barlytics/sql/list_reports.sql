SELECT row_number() OVER (ORDER BY run_timestamp DESC, id DESC) AS rn,
       id, ticker, company_name, run_timestamp, strategy_params, performance_metrics, chart_image
FROM backtest_reports
