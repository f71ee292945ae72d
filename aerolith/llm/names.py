"""Common names by script and gender, for finding and exchanging them.

No name stands in two lists, as its surrogate comes from the list it is in.
"""

GIVEN_NAMES = {group: names.split() for group, names in {
    ("latin", "female"): """
        Abigail Adriana Agnieszka Aisha Alejandra Alessandra Alice Alicia Alina Allison Amanda Amelia Amina Amy Ana
        Anastasia Angela Angelika Anita Anja Anke Ann Anna Anne Annette Antonia Astrid Aurélie Ayşe Barbara Beata
        Beatrice Beatriz Benedetta Bianca Birgit Brenda Brigitte Carla Carmen Carol Carolina Caroline Caterina
        Catherine Cécile Céline Charlotte Chiara Christina Christine Cindy Claire Clara Claudia Cristina Cynthia
        Daniela Deborah Denise Diana Diane Donna Dorota Dorothy Edith Ekaterina Elena Eleanor Elif Élise Elisabeth
        Elizabeth Elke Ella Emily Emma Erika Esther Eva Evelyn Ewa Fatima Federica Fernanda Fiona Florence Francesca
        Françoise Franziska Frida Gabriela Giulia Gloria Greta Guadalupe Gudrun Hannah Heather Heike Helen Helena
        Hélène Ilaria Ines Inês Inge Ingrid Irene Irina Isabel Isabella Isabelle Jacqueline Jane Janet Janice Jelena
        Jennifer Jessica Joana Joanna Josephine Joyce Juana Judith Julia Juliana Julie Jutta Karen Karin Katarzyna
        Katharina Katherine Kathleen Katja Katrin Khadija Kimberly Kristin Lakshmi Larissa Laura Lauren Layla Lea
        Lena Leticia Linda Lisa Lucía Lucie Luisa Magdalena Małgorzata Manon Manuela Margaret Margarita Maria María
        Mariana Marie Marina Marlene Marta Martha Martina Mary Mathilde Megan Melanie Melissa Mercedes Mia Michelle
        Mónica Monika Nadia Nancy Natalia Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela Patricia Paula Petra
        Pilar Priya Rachel Raquel Rebecca Renate Rocío Rosa Ruth Sabine Samantha Sandra Sara Sarah Sharon Silvia
        Sofia Sofía Sonja Sophia Sophie Stefanie Stephanie Susan Susanne Svetlana Sylvie Tatiana Teresa Theresa
        Ursula Ute Valentina Valeria Valérie Vanessa Vera Verónica Véronique Victoria Virginie Ximena Yasmin
        Yolanda Yvonne Zainab Zeynep Zoe Zofia""",
    ("latin", "male"): """
        Aaron Abdul Abdullah Adam Adrian Ahmed Ahmet Alan Albert Alberto Alejandro Alessandro Alexander Alexandre
        Alfred Ali Álvaro Anders André Andreas Andrés Andrew Andrzej Anthony Antoine António Antonio Arjun Arnaud
        Arthur Axel Benjamin Bernard Bernd Björn Brandon Brian Bruno Carlos Charles Christian Christoph Christopher
        Christophe Daniel Dario Davide David Dennis Didier Diego Dieter Dirk Dmitri Donald Douglas Eduardo Edward
        Emmanuel Enrique Eric Erik Ernesto Étienne Fabian Fabio Felipe Felix Fernando Filippo Florian Francesco
        Francisco Franck François Frank Franz Frédéric Friedrich Gary George Georg Gerald Gerhard Giorgio Giovanni
        Giuseppe Gonzalo Gregory Guillaume Günter Gustavo Hans Harald Harold Hassan Heinrich Helmut Henrik Henry
        Hiroshi Holger Horst Hussein Ibrahim Ignacio Igor Isaac Ivan Iván Jacob Jacques Jaime James Jan Jason Javier
        Jeffrey Jens Jeremy Jérôme Jesús João Joachim Joaquín Joe Johan Johannes John Jonas Jonathan Jorge José Joseph
        Joshua Juan Julien Jürgen Justin Karl Keith Kenneth Kenji Kevin Klaus Krzysztof Lars Larry Laurent Leonardo
        Lorenzo Louis Luca Lucas Ludwig Luigi Luis Lukas Manfred Manuel Marc Marcel Marcin Marco Marcos Mario Markus
        Martin Mateo Matteo Matthew Matthias Maurice Maximilian Mehmet Michael Michel Miguel Mohamed Mohammed Muhammad
        Mustafa Nathan Nicholas Nicolas Niklas Nikolai Norbert Olaf Oliver Olivier Omar Oscar Óscar Otto Pablo Paolo
        Pascal Patrick Paul Paulo Pavel Pedro Peter Philip Philippe Pierre Piotr Rafael Rainer Raj Rajesh Ralf Ramón
        Raymond René Ricardo Richard Robert Roberto Rodrigo Roger Roland Ronald Rubén Rüdiger Rudolf Ryan Samuel
        Santiago Scott Sebastian Sébastien Sergei Sergio Simon Stefan Stefano Stephen Steven Sven Tadeusz Takashi
        Thierry Thomas Thorsten Timothy Tobias Tomasz Tyler Ulrich Uwe Vicente Victor Vincent Vladimir Walter Werner
        Wilhelm William Wolfgang Xavier Yannick Yusuf Yves Zachary""",
    ("latin", "either"): """
        Alex Andrea Ashley Camille Casey Charlie Chris Claude Dominique Gabriele Jamie Jean Kim Leslie Morgan Nicola
        Robin Sam Sascha Simone Taylor Toni""",
    ("cyrillic", "female"): """
        Александра Алина Алла Анастасия Ангелина Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения
        Екатерина Елена Елизавета Жанна Зинаида Инна Ирина Карина Кристина Ксения Лариса Лидия Людмила Маргарита
        Марина Мария Надежда Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана Софья Тамара Татьяна Ульяна Юлия
        Яна""",
    ("cyrillic", "male"): """
        Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл
        Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Руслан Сергей Станислав Степан Тимофей
        Фёдор Юрий Ярослав""",
    ("greek", "female"): """
        Αγγελική Αικατερίνη Αλεξάνδρα Αναστασία Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κατερίνα
        Κωνσταντίνα Μαρία Παναγιώτα Σοφία Χριστίνα""",
    ("greek", "male"): """
        Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Ιωάννης Κώστας Κωνσταντίνος
        Μιχάλης Νίκος Νικόλαος Παναγιώτης Πέτρος Σπύρος Χρήστος""",
    ("hebrew", "female"): "אסתר דינה חנה יעל מיכל מרים נועה רבקה רחל רונית שרה תמר",
    ("hebrew", "male"): "אברהם אורי איתי אליהו דוד דניאל יוסף יעקב יצחק משה עומר שלמה",
    ("arabic", "female"): "آمنة خديجة زينب سارة سعاد عائشة فاطمة ليلى مريم نادية هدى ياسمين",
    ("arabic", "male"): "أحمد إبراهيم حسن حسين خالد سعيد طارق عبدالله علي عمر محمد محمود مصطفى يوسف",
    ("devanagari", "female"): "अंजलि अनीता कविता गीता दीपिका नेहा पूजा प्रिया मीना रेखा लक्ष्मी सीता सुनीता",
    ("devanagari", "male"): "अजय अमित अर्जुन अनिल मोहन राजेश राहुल रमेश रवि विजय संजय सुनील सुरेश",
    ("chinese", "female"): "丽 丽娟 娜 婷婷 小红 敏 晓丽 秀兰 秀英 秀珍 芳 静 雪梅 桂英 玉兰 美玲 淑芬 雅婷",
    ("chinese", "male"): "伟 俊杰 强 志强 志明 建国 建华 小明 文杰 洋 磊 浩然 军 国强 子轩 家豪 宗翰 冠宇",
    ("japanese", "female"): "花子 恵子 久美子 幸子 洋子 由美子 裕子 真由美 陽子 美咲 愛子 智子 和子 さくら",
    ("japanese", "male"): "一郎 太郎 次郎 健太 健一 大輔 拓也 翔太 浩二 直樹 誠一 達也 和也 隆",
    ("korean", "female"): "민지 서연 서윤 수빈 수진 영희 예은 유진 은주 은지 지민 지영 지은 하은 혜진 미경",
    ("korean", "male"): "민수 민준 도윤 동현 상훈 서준 성민 성호 승현 영수 영호 재현 정훈 준호 지훈 현우",
}.items()}

# Where no capitals tell a name from other words, a listed family name must
# stand beside the given name: behind it, or before it in East Asia.
FAMILY_NAMES = {script: names.split() for script, names in {
    "hebrew": "אברמוב אזולאי ביטון גבאי דהן חדד כהן לוי מזרחי פרידמן פרץ שפירא",
    "arabic": "الأحمد الحسن الحسيني الخطيب الزهراني السيد الشريف العلي الغامدي القحطاني المصري النجار حداد منصور",
    "devanagari": "अग्रवाल गुप्ता चौधरी जोशी पटेल पांडे मिश्रा मेहता यादव वर्मा शर्मा शुक्ला सिंह",
    "chinese": "王 李 张 刘 陈 杨 赵 黄 周 吴 徐 孙 胡 朱 林 何 郭 罗 梁 宋 郑 谢 韩 唐 冯 董 萧 程 曹 袁 邓 許 陳 張 劉 楊 黃 吳 趙 孫 鄭 謝",
    "japanese": "佐藤 鈴木 高橋 田中 伊藤 渡辺 山本 中村 小林 加藤 吉田 山田 佐々木 山口 松本 井上 木村 斎藤 清水 山崎",
    "korean": "김 이 박 최 정 강 조 윤 장 임 한 오 서 신 권 황 안 송 류 홍",
}.items()}
FAMILY_FIRST = ("chinese", "japanese", "korean")

# Titles that stand before a person's name, and words that link its parts.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora",
          "Sr", "Sra", "Господин", "Госпожа"]
LINKS = ["van", "von", "zu", "der", "den", "de", "del", "della", "di", "da", "dos", "du", "la", "le", "bin", "ibn", "al"]
