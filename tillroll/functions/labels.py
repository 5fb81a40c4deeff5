"""Fixed vocabularies: output labels, band edges, taxonomy and keyword stems.

These values define reported results and are kept verbatim.
"""

# Default thresholds of the customer metrics.
MARGIN_PERCENT = 0.20
NEW_CUSTOMER_DAYS = 30
SLEEPING_THRESHOLD = 1.5
CHURNED_THRESHOLD = 3.0

# RFM score bands: (upper bound inclusive, score), tested in order; else the last score.
RECENCY_BANDS = [(7, 5), (30, 4), (90, 3), (180, 2)]
RECENCY_ELSE = 1
FREQUENCY_BANDS = [(0.1, 1), (0.25, 2), (0.5, 3), (1.0, 4)]
FREQUENCY_ELSE = 5
MONETARY_BANDS = [(1000, 1), (5000, 2), (15000, 3), (50000, 4)]
MONETARY_ELSE = 5

# RFM segments with their listed three-digit scores (r, f, m), in lookup order.
RFM_SEGMENT_SCORES = [
    ("Чемпионы", [555, 554, 545]),
    ("Лояльные", [455, 544, 454, 445, 444]),
    ("Потенциальные лояльные", [533, 433]),
    ("Требуют внимания", [333, 334, 343]),
    ("Засыпающие", [233, 223, 232, 322]),
    ("В зоне риска", [222, 122, 212, 221]),
    ("Уходящие", [112, 121, 211]),
    ("Потерянные", [111]),
    ("Новые", [511, 512, 411, 412]),
]
SEGMENT_LOYAL = "Лояльные"
SEGMENT_NEW = "Новые"
SEGMENT_DORMANT = "Засыпающие"
SEGMENT_LOST = "Потерянные"
SEGMENT_UNKNOWN = "Неопределён"

# Lifecycle stages.
STAGE_NEW = "Новый"
STAGE_ACTIVE = "Активный"
STAGE_SLEEPING = "Засыпающий"
STAGE_CHURNED = "Потерянный"

# Lifetime value segments: (lower bound inclusive, label); else the last label.
CLV_BANDS = [(50000, "VIP"), (20000, "Высокий"), (5000, "Средний")]
CLV_ELSE = "Низкий"
# Churn risk: (lower bound inclusive, label); else the last label.
CHURN_BANDS = [(0.7, "Высокий"), (0.3, "Средний")]
CHURN_ELSE = "Низкий"
# XYZ by purchase regularity.
XYZ_BANDS = [(0.7, "X"), (0.4, "Y")]
XYZ_ELSE = "Z"

# Category shown for a product without one.
NO_CATEGORY = "Без категории"
UNCLASSIFIED = "Не классифицировано"

# Basket size bands by units per receipt.
BASKET_ONE = "1 товар"
BASKET_2_3 = "2-3 товара"
BASKET_4_5 = "4-5 товаров"
BASKET_6_10 = "6-10 товаров"
BASKET_MORE = "10+ товаров"

# Price segments by quartile of a product's mean price.
PRICE_ECONOMY = "Эконом"
PRICE_MID_LOW = "Средний-"
PRICE_MID_HIGH = "Средний+"
PRICE_PREMIUM = "Премиум"

# Receipt discount brackets: (upper bound inclusive of pct, label); 0 is exact.
DISCOUNT_ZERO = "0% (без скидки)"
DISCOUNT_BANDS = [(5, "1-5%"), (10, "6-10%"), (15, "11-15%"), (20, "16-20%"),
                  (30, "21-30%"), (50, "31-50%")]
DISCOUNT_ELSE = "50%+"

# Customer discount behaviour by share of discounted receipts (percent, upper bound exclusive).
BEHAVIOR_NEVER = "Никогда не использует скидки"
BEHAVIOR_BANDS = [(25, "Редко (< 25%)"), (50, "Иногда (25-50%)"), (75, "Часто (50-75%)")]
BEHAVIOR_ELSE = "Всегда (75%+)"

# Day names, 0 = Sunday.
WEEKDAY_NAMES_RU = ["Воскресенье", "Понедельник", "Вторник", "Среда", "Четверг",
                    "Пятница", "Суббота"]
# Month names, January first.
MONTH_NAMES_RU = ["Январь", "Февраль", "Март", "Апрель", "Май", "Июнь", "Июль",
                  "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь"]

# Product taxonomy, in match order.
TAXONOMY = [
    "Обувь спортивная",
    "Обувь повседневная",
    "Одежда спортивная",
    "Одежда повседневная",
    "Сумки и рюкзаки",
    "Тренажёры",
    "Спортинвентарь",
    "Мячи",
    "Велосипеды",
    "Ролики и скейты",
    "Спортивное питание",
    "Защита и экипировка",
    "Аксессуары",
    "Другое",
]
OTHER_CATEGORY = "Другое"

# Keyword stems that map a free-form label to a category, tested in this order
# (first contained stem wins). One sports shop's vocabulary in English, Romanian
# and Russian.
LABEL_KEYWORDS = [
    ("adidas", "Обувь спортивная"), ("nike", "Обувь спортивная"),
    ("sneaker", "Обувь спортивная"), ("кроссов", "Обувь спортивная"),
    ("running", "Обувь спортивная"), ("training", "Обувь спортивная"),
    ("boot", "Обувь повседневная"), ("ghete", "Обувь повседневная"),
    ("papuc", "Обувь повседневная"), ("shoe", "Обувь повседневная"),
    ("sandal", "Обувь повседневная"),
    ("tricou", "Одежда спортивная"), ("t-shirt", "Одежда спортивная"),
    ("short", "Одежда спортивная"), ("legging", "Одежда спортивная"),
    ("hoodie", "Одежда спортивная"), ("hanorac", "Одежда спортивная"),
    ("bustiera", "Одежда спортивная"), ("swim", "Одежда спортивная"),
    ("costume", "Одежда спортивная"),
    ("jacket", "Одежда повседневная"), ("jacheta", "Одежда повседневная"),
    ("pant", "Одежда повседневная"), ("sock", "Одежда повседневная"),
    ("underwear", "Одежда повседневная"),
    ("bag", "Сумки и рюкзаки"), ("rucsac", "Сумки и рюкзаки"),
    ("backpack", "Сумки и рюкзаки"), ("geanta", "Сумки и рюкзаки"),
    ("stepper", "Тренажёры"), ("treadmill", "Тренажёры"), ("trainer", "Тренажёры"),
    ("bench", "Тренажёры"), ("banca", "Тренажёры"),
    ("dumbbell", "Спортинвентарь"), ("kettlebell", "Спортинвентарь"),
    ("rope", "Спортинвентарь"), ("yoga", "Спортинвентарь"), ("saltea", "Спортинвентарь"),
    ("racket", "Спортинвентарь"), ("boxing", "Спортинвентарь"), ("glove", "Спортинвентарь"),
    ("band", "Спортинвентарь"),
    ("ball", "Мячи"), ("minge", "Мячи"), ("football", "Мячи"), ("basketball", "Мячи"),
    ("bike", "Велосипеды"), ("biciclet", "Велосипеды"), ("cycling", "Велосипеды"),
    ("skate", "Ролики и скейты"), ("patine", "Ролики и скейты"), ("roller", "Ролики и скейты"),
    ("skateboard", "Ролики и скейты"), ("scuter", "Ролики и скейты"),
    ("protein", "Спортивное питание"), ("bcaa", "Спортивное питание"),
    ("creatine", "Спортивное питание"), ("vitamin", "Спортивное питание"),
    ("carnitine", "Спортивное питание"), ("supplement", "Спортивное питание"),
    ("oshee", "Спортивное питание"), ("caffeine", "Спортивное питание"),
    ("spirulina", "Спортивное питание"),
    ("helmet", "Защита и экипировка"), ("casca", "Защита и экипировка"),
    ("protec", "Защита и экипировка"), ("goggle", "Защита и экипировка"),
    ("ochelari", "Защита и экипировка"),
    ("cap", "Аксессуары"), ("hat", "Аксессуары"), ("sapca", "Аксессуары"),
    ("headband", "Аксессуары"), ("belt", "Аксессуары"), ("watch", "Аксессуары"),
    ("bottle", "Аксессуары"), ("towel", "Аксессуары"),
]
