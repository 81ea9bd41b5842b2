-- Ledger rows with a flag for every line of the profit and loss that they feed.
WITH labelled AS (SELECT *, coalesce(service_group, '') AS g, coalesce(accrual_type, '') AS t FROM oz_ledger)
SELECT *,
    t IN ('Выручка', 'Возврат выручки', 'Баллы за скидки', 'Программы партнёров') AS is_revenue_op,
    g = 'Вознаграждение Ozon' OR t = 'Эквайринг' AS is_commission,
    t = 'Кросс-докинг' AS is_log_inbound,
    t IN (
        'Вывоз товара со склада силами Ozon: Доставка курьером', 'Доставка возвратов до склада продавца силами Ozon'
    ) AS is_log_to_seller,
    g = 'Услуги доставки'
        OR (g = 'Услуги агентов' AND t IN ('Последняя миля', 'Последняя миля - отмена начисления')) AS is_log_sales,
    g IN ('Другие услуги', 'Компенсации и декомпенсации', 'Прочие начисления')
        OR (g = 'Услуги агентов' AND NOT is_commission AND NOT is_log_sales) AS is_other_services,
    g = 'Услуги FBO' AND NOT is_log_inbound AND NOT is_log_to_seller AS is_storage,
    t IN ('Баллы за отзывы', 'Приобретение отзывов на платформе') AS is_reviews,
    g = 'Продвижение и реклама' AND NOT is_reviews
        AND t NOT IN ('Трафареты', 'Продвижение в поиске', 'Вывод в топ') AS is_promotion
FROM labelled
